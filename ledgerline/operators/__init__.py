"""DataFrame -> DataFrame transforms. Each works on batch and streaming input alike
unless its docstring says otherwise."""
