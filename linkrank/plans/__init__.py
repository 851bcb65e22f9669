"""End-to-end jobs.

Every public function here takes ``(spark, tables_dir)``: it reads the
tables it needs from ``tables_dir`` and returns the job's result as a
DataFrame.  Jobs that also write files put them in a new folder under the
session's shared checkpoint folder unless given an output path.
"""
