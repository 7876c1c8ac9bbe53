"""DataFrame-to-DataFrame table operators: profiles, lookups, paging and reports."""
