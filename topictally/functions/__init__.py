"""Column expressions: decoding, tokenizers, time floors, ids and line formats."""
