from stratamart.cli import main

raise SystemExit(main())
