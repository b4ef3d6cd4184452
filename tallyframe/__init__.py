"""tallyframe: line-table analytics on Spark.

Word frequencies and length statistics over text, citation counts, graph
views and histograms over citation exports, and weighted lookup-list shares
over yearly name facts, all as lazy DataFrame functions built from Spark's
own operators.

Subpackages:

* ``functions``: column expressions (splitting, strict parsing, formatting);
* ``sources``: line tables, raw text files, lookup lists and text sinks;
* ``operators``: parsing, aggregation, joins, ordering, sketches, graphs;
* ``plans``: the end-to-end analyses, one function per result;
* ``streaming``: incremental versions fed by arriving files.
"""

__version__ = "0.1.0"
