"""The jobs: each reads its inputs, applies the library's transformations and writes its outputs."""
