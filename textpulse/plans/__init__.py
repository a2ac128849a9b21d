"""Load plans that write tables: initial, delta, scheduled and resumed loads, keyed merges."""
