"""Column expressions: text cleaning, time parsing, money and lineage."""
