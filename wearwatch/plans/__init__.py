"""Pipeline jobs that connect operators to their output tables.

To resume an interrupted job, repeat the same call: the job finds the incomplete run recorded in its folder, skips
completed writes and performs each remaining write exactly once. Passing an explicit ``run_id`` makes the call
idempotent, so even repeating a completed run is a no-op.
"""
