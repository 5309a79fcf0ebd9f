"""barlake: daily price bars from feed files to versioned gold, on Spark.

Feed CSV files stream into bronze (typed bars), silver (repaired bars) and
gold (per-ticker daily metrics under an event-time watermark). Gold is a
versioned table of change rows that supports deletes, merges, history,
reads as of a version and per-ticker trend lines.
"""
