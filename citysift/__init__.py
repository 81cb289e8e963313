"""citysift: Spark-native batch and streaming jobs for messy landed city records.

Landed text files (one row per line) are parsed positionally, validated,
deduplicated, summarised into log-scale histograms, ranked, joined to a region
lookup and written back out, all with Spark's built-in DataFrame operators.

Packages:

* :mod:`citysift.functions` - column expressions (splitting, parsing, bins, randomness)
* :mod:`citysift.sources` - landed tables, positional parsing, generators
* :mod:`citysift.operators` - reusable DataFrame-to-DataFrame operators
* :mod:`citysift.sinks` - text, single-file, compacted and versioned writers
* :mod:`citysift.plans` - the batch jobs
* :mod:`citysift.streaming` - the streaming jobs
"""

__version__ = "0.1.0"
