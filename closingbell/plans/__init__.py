"""End-to-end batch jobs: read the inputs, apply the operators, write the results.

Each job writes to named subfolders of its output folder and never modifies its inputs. Jobs are
idempotent: a rerun, whether or not the previous run finished, overwrites those subfolders with the
same results. Previous outputs are archived under `_superseded`.
"""
