"""The delay model and the query jobs that read whole tables from a folder."""
