"""Structured Streaming jobs. Each takes ``(spark, data_dir, output_dir, pace)``.

Checkpoints are saved under ``output_dir``, so a job restarted with the same directory resumes where
it stopped. Clinical records can arrive months late and still matter, so no job sets a watermark:
results are independent of batch boundaries and arrival order.
"""
