"""Maintenance jobs that span multiple stores: provisioning, clearing and audits."""
