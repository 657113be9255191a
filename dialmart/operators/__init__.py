"""DataFrame operators of the mart: staging, data-quality checks, profiling,
aggregations, the contact-by-cell matrix and record versioning."""
