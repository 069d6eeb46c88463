"""Table-level operators: reshaping of replies and long rows, refinement
into bars, indicators, analyses, upserts, data-quality checks, split
adjustment, sketches, correlation and clustering."""
