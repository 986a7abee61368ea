"""Entry points for every job and report, each taking a SparkSession and an archive path.

Reports are computed directly from the archived lines. Jobs that read files are *replayed*: the
archived rows are written to a working directory in the job's input format, the job runs there as it
does in production, and the function returns the job's stored output.
"""
