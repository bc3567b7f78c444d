"""Operators for preparing language-model training data, and the queries that apply them.

The rest of the package does not depend on this subpackage.
"""
