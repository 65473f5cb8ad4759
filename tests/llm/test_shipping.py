"""Every operator runs on workers that can't import this package."""

from __future__ import annotations

import os
import subprocess
import sys

JOBS = """
import sys
sys.path.append(sys.argv[1])  # only here: workers get their own path
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from prodgraph.llm import contamination, packing, prefix_tree, quality, quality_classifier, repeats, secret_scan, shingle_join, spelling, token_files, toxicity

spark = (
    SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
    .config("spark.sql.warehouse.dir", f"{sys.argv[2]}/warehouse").config("spark.checkpoint.dir", f"{sys.argv[2]}/checkpoints").getOrCreate()
)

def importable(batches):
    import importlib.util
    import pyarrow as pa
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"found": [importlib.util.find_spec("prodgraph") is not None]})

assert not spark.range(1).mapInArrow(importable, "found boolean").first().found
words = [f"w{i * 7919 % 1000}x{i} longword" for i in range(200)]
docs = spark.createDataFrame([(i, " ".join(words[i % 3 :]), "s", i % 2) for i in range(12)], "doc_id long, text string, source string, label int")
turns = docs.select(F.col("doc_id").alias("conv_id"), F.lit(1).alias("turn"), F.lit("user").alias("role"), "text")
tokenizer = sys.argv[3]
token_files.write_token_files(docs, f"{sys.argv[2]}/ids", tokenizer, end_id=2)
vectors = quality_classifier.word_vectors(docs)
results = {
    "quality": quality.keep_good(docs),
    "near duplicates": shingle_join.components(docs),
    "one of each": shingle_join.drop_near_duplicates(docs),
    "repeats": repeats.repeated_passages(docs),
    "contamination": contamination.drop_contaminated(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
    "secrets": secret_scan.redact(docs),
    "packing": packing.pack(docs, tokenizer, end_id=1),
    "token files": token_files.scan_token_files(spark, f"{sys.argv[2]}/ids"),
    "toxicity": toxicity.score(docs, toxicity.fit(docs)),
    "quality scores": quality_classifier.score(docs, quality_classifier.fit(docs, vectors), vectors),
    "prefix tree": prefix_tree.prefix_tree(turns)[0],
    "spelling": spelling.variants(docs),
}
for name, result in results.items():
    result.collect()
    print("ran", name)
spark.stop()
"""


def test_workers_need_not_have_the_package(tmp_path, byte_tokenizer):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    script = tmp_path / "jobs.py"
    script.write_text(JOBS)
    clean = {k: v for k, v in os.environ.items() if k not in ("PYTHONPATH", "SPARK_ENV_LOADED")}
    run = subprocess.run([sys.executable, str(script), root, str(tmp_path), byte_tokenizer], cwd=tmp_path, env=clean, capture_output=True, text=True, timeout=600)
    assert run.returncode == 0, run.stderr[-3000:]
    assert run.stdout.count("ran ") == 12
