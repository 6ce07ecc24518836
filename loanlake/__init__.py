"""loanlake: a Spark-native credit-risk datamart.

Raw loan ledgers and customer feeds become monthly bronze, silver and gold
tables; on top of them sit default-rate reports, data-quality audits,
correlation and mutual-information feature scoring.  Every rule is a
``Column -> Column`` function, every table a ``DataFrame -> DataFrame``
function, and only :mod:`loanlake.sources` touches storage.
"""

__version__ = "0.1.0"
