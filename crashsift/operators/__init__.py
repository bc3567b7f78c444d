"""DataFrame-to-DataFrame building blocks of the search and its reports."""
