from coinledger.cli import main

raise SystemExit(main())
