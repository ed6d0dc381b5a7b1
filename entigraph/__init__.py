"""entigraph: entity-graph jobs for sanctions lists, PEP registers and company registries on Spark.

The unit of data is the *statement*: one value of one property of one entity, with
its provenance.  Every job is a plain ``DataFrame -> DataFrame`` function; the
``entigraph.plans.jobs`` module wires them to the tables of a data folder.
"""

__version__ = "0.1.0"
