"""Runnable jobs: each reads source tables under a root folder and returns a DataFrame."""
