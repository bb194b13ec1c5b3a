"""filmgrid: a Spark-native catalog platform for film and television dumps.

Raw tab-separated dumps are loaded as all-text tables, normalised into eleven
typed canonical tables, checked with declarative data-quality rules and
queried by a library of analytical jobs.  Everything runs as DataFrame plans
on a SparkSession; nothing is collected to the driver.
"""

__version__ = "0.1.0"
