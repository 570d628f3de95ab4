"""DataFrame-to-DataFrame transformations: loaders, checks, matching, standings and reports."""
