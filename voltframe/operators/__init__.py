"""DataFrame-to-DataFrame operators that the jobs in ``voltframe.plans`` chain together."""
