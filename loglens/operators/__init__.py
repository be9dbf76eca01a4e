"""DataFrame -> DataFrame operators; each works on batch and streaming frames
unless its docstring says it needs a batch (global order or ranking)."""
