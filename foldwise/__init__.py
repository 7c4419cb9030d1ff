"""foldwise: stratified sampling, stratified cross-validation and classifier evaluation on Spark.

Every operator takes and returns a DataFrame and stays distributed: nothing row-level is
collected to the driver. ``foldwise.plans`` composes the operators into ready-made jobs over
the yellow-cab trip feed and over a model-evaluation study store.
"""

__version__ = "0.1.0"
