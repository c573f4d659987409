"""Clinic jobs: text repair, late-payment fines, community service and annual accreditation."""
