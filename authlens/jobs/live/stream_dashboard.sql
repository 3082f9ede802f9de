$dashboard_panels
