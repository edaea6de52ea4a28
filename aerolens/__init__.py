"""aerolens: Spark-native analytics for airline customer reviews.

The package turns crawled review pages, staged review records and scraped-item
messages into cleaned reviewer, date, trip and comment tables, a review fact
table, and the reports built on them: route and cabin counts, satisfaction
trends, complaint keyword phrases and data-quality summaries.

Layout:
    functions/  column expressions shared by the operators (pure, JVM-side)
    sources/    readers and writers: Parquet tables, staged CSV, JDBC,
                phrase files, HTML listing pages, message payloads
    operators/  DataFrame -> DataFrame building blocks
    plans/      jobs that read the input tables from a directory and run
                the operators end to end
    streaming/  Structured Streaming versions of the ingest and count jobs
"""

__version__ = "0.1.0"
