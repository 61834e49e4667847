"""Compositions of operators into the load, its reports and audits."""
