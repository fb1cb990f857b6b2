"""End-to-end jobs. Each takes a SparkSession and a data directory and returns its main result.

Other options are keyword arguments. Jobs that write files take ``output_dir``, which defaults to a new directory
under the cluster's shared directory. Rerunning with the same ``output_dir`` resumes an interrupted job.
"""
