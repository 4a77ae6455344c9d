"""DataFrame -> DataFrame operators over the shop tables and logs."""
