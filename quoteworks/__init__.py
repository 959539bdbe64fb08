"""quoteworks: a Spark-native pipeline for stock and coin quote data.

The package turns raw price-provider responses into typed quote tables,
publishes and decodes keyed JSON topic records, archives quote streams to
Parquet with checkpointed recovery, validates and routes serving envelopes,
and derives market analytics (daily bars, returns, volatility, sketches)
from the archived quotes.  Everything is expressed with the DataFrame and
Structured Streaming APIs so that Catalyst plans the work.

Layout:
  functions/  Column helpers (numeric coercion, time text, labels, JSON).
  sources/    Table readers, topic sources and landing helpers.
  operators/  DataFrame -> DataFrame building blocks.
  plans/      Named jobs taking (spark, root) that read the landed tables.
  streaming/  Structured Streaming jobs: archives, fan-out, stateful views.
"""

__version__ = "0.1.0"
