"""Continuous versions of the intake, revenue, booking and floor-list jobs.

All of them read a feed folder with Structured Streaming, checkpoint to a
folder the caller names (on the cluster's shared storage), and either append
to an exactly-once file sink or commit each micro-batch's rows once, so a
replayed batch adds nothing and nothing is ever deleted.
"""
