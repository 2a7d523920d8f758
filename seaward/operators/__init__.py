"""DataFrame -> DataFrame operators.

None of them collects rows to the driver, reads the clock or creates a session; each
returns a lazy plan that Catalyst optimises as a whole.  A few run a small job while
they build that plan: a count bounded by the broadcast limit before a list is
broadcast (``joins``), and a checkpoint of intermediate rows that several branches
reuse (``updates.late_update_report``).
"""
