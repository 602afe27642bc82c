"""Continuous forms of the jobs: file or Kafka topics in, checkpointed appends and upserts out."""
