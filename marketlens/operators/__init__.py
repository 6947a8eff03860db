"""DataFrame -> DataFrame operators of the post and news jobs."""
