"""The batch jobs that build the warehouse: raw tables, staging tables, reports and views."""
