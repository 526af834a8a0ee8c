"""Model trainers. Each returns a Spark ML ``PipelineModel`` that ``persistence`` can save and load."""
