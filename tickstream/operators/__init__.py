"""DataFrame -> DataFrame operators; each runs unchanged on batch or streaming input
unless its docstring says otherwise."""
