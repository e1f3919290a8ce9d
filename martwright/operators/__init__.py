"""DataFrame operators: joins, reports, quality profiles and breakdowns."""
