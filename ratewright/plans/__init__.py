"""Ready-made queries. Each is a function of a session and a folder of input tables.

A plan fixes the standard arguments of an operator, model or job. Plans that store something work
in a fresh warehouse under the cluster's shared folder and return what they read back from it.
"""
