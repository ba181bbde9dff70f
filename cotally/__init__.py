"""cotally: term co-occurrence and tag association counts on Spark.

The package is a set of DataFrame functions:

* :mod:`cotally.functions` -- column expressions (tokenizers, line splitting,
  rounding to symbols, path keys, text formats);
* :mod:`cotally.sources` -- readers for line tables, text files, whole files,
  tag files and descriptor lines;
* :mod:`cotally.operators` -- the counting, joining and ranking operators;
* :mod:`cotally.sinks` -- the key-tab-value text writer and small-file packing;
* :mod:`cotally.plans` -- end-to-end jobs over a folder of tables;
* :mod:`cotally.streaming` -- incremental and streaming versions of the counts.
"""

__version__ = "0.1.0"
