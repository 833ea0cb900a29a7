"""Logical plans: silver models, gold marts, reports, incremental merges and jobs."""
