"""Batch jobs that read from and write to the data lake, and the daily pipeline that orchestrates them."""
