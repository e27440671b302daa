"""caretide: Spark-native analytics, data quality and loading for clinical records and
recurring-task schedules.

Packages: :mod:`caretide.operators` (DataFrame operators), :mod:`caretide.plans`
(runnable jobs over a folder of tables), :mod:`caretide.streaming` (streaming jobs),
:mod:`caretide.sources` (table I/O), :mod:`caretide.functions` (column expressions);
:mod:`caretide.model` describes the tables.
"""

__version__ = "0.1.0"
