"""End-to-end pipelines that chain stages, persist their results and can be rerun after an interruption."""
