"""Run logging and monitoring reports for warehouse loads."""
