"""pitlane: a Spark lakehouse for motorsport results.

Raw CSV-export tables are typed into a silver star schema, rolled up into
pre-aggregated gold tables, and served through parameterised DataFrame
queries, with data-quality, audit and streaming-ingest jobs alongside.
"""
