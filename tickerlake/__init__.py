"""Daily market-price lakehouse on Spark.

Raw quote-service replies are refined into raw long rows (bronze), typed
daily bars and a ticker dimension (silver), and an indicator table (gold),
from which the analyses run.  Every stage is a DataFrame-to-DataFrame
function; only :mod:`tickerlake.sources` touches storage.
"""

__version__ = "0.1.0"
