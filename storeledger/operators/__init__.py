"""DataFrame -> DataFrame transforms shared by the queries and jobs."""
