"""fleetbook: a host and group inventory engine built on Spark DataFrames.

The inventory is four tables -- groups, hosts, host memberships and group
nesting -- plus an optional change feed of hosts and a log of lookup requests.
The package turns them into the listing an automation tool consumes (groups
with their hosts, children and variables, and per-host variables), answers
host lookups and scope requests, audits the tables, and publishes versioned
snapshots. Every operator is a function from DataFrames to DataFrames so that
Catalyst plans the whole job; the few actions (writes, loop tests of graph
searches, strict validation) are explicit.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
