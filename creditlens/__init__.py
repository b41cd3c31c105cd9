"""creditlens: supply-chain credit analytics on Spark.

Every public function is a pure transformation over DataFrames: order lines become
trade indicators, indicators become scores, grades, limits and approval decisions,
and bank ledgers become loan-book and merchant reports.  Policy (weights, grade
bands, rules) and report dates are arguments, never globals.
"""

__version__ = "0.1.0"
