"""Column expressions, window specs and small array helpers that run on executors."""

from pyspark import cloudpickle

from marketbars.functions import forests

# Pickle the array helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(forests)
