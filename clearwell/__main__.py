from clearwell.cli import main

raise SystemExit(main())
