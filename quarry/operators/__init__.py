"""General DataFrame operators (``DataFrame -> DataFrame``) shared by the jobs."""
