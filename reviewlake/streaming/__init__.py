"""Structured Streaming jobs over the load stream of the entity store and the dump manifest.

Every job takes a streaming DataFrame (any source: files landing in a folder, a queue, ...),
keeps its progress and operator state in a checkpoint folder, and writes each micro-batch to
its output tables under the batch id with dynamic partition overwrite. A batch that is re-run
after a stop or a lost executor rewrites exactly its own partition, so the tables never lose or
repeat a batch. Each job's final table is a batch view over those outputs.
"""
