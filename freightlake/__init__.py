"""freightlake: order, shipment and inventory analytics on Spark.

``freightlake.queries`` has one function per named query, ``freightlake.plans.jobs``
the scheduled jobs; see the README for the layers and how to run them.
"""
