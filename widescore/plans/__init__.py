"""Distributed execution strategies shared by the operators.

Each one keeps task size bounded when the data is skewed towards a single feature, model or class.
"""
