"""harvestlake: Spark jobs for a fresh-produce shop's back office.

The package is organised the way a Spark job is: ``sources`` read raw inputs
with declared schemas, ``functions`` hold reusable Column expressions,
``operators`` turn DataFrames into DataFrames, ``sinks`` write results,
``streaming`` runs the incremental variants and ``plans`` wire complete jobs
from a data folder to written outputs.
"""

__version__ = "0.1.0"
