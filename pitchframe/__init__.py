"""pitchframe: pitch-level baseball analytics on Spark DataFrames.

Every operator is a pure ``DataFrame -> DataFrame`` function that handles all
games, players and seasons at once; jobs in :mod:`pitchframe.plans.jobs` read
the landed tables from a folder and compose the operators.
"""

__version__ = "0.1.0"
