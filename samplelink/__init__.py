"""Record linkage on Spark between a field study's sample vials and the captures they came from."""

__version__ = "0.1.0"
