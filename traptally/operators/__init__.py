"""Composable ``DataFrame -> DataFrame`` operators.

``scope`` filters, ``dedup`` repeat handling, ``flatten`` JSON unnesting,
``catalog`` workflow dimensions, ``consensus`` single-winner votes and the
summary report, ``plurality`` multi-species consensus and season votes,
``matrix`` vote tallies, ``stats`` project figures, ``sessions`` volunteer
sessions, ``activity`` hourly series, ``quality`` audits and agreement,
``approx`` sketches.
"""
