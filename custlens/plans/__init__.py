"""The business queries, one module per domain. Each query is a lazy
function from DataFrames (read with ``custlens.sources.tables``) to a
DataFrame."""
