"""DataFrame -> DataFrame operators for logs, text and weekly series."""
